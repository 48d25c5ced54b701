-- The feed lines that cannot be loaded.
-- uses: judged_lines
SELECT feed, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
