"""Hypothesis settings for the corpus tests."""

from hypothesis import settings

# Disable the deadline: the first example's runtime is dominated by loading Arrow's kernels.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
