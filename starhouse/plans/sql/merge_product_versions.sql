-- The merged product versions, cleansed from scratch.
-- uses: merged_versions
WITH crm_prd_info AS (FROM merged_versions)
FROM (${silver_products})
