"""Post title analysis: trending words and crossposting."""

from feedlens.plans.titles.trends import trending_title_words

__all__ = [
    "trending_title_words",
]
