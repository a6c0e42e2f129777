"""Table maintenance jobs: backfills, compaction and upserts."""

from feedlens.plans.maintenance.archives import backfill_archives, consolidate_archives
from feedlens.plans.maintenance.post_state import post_score_history, upsert_post_state
from feedlens.plans.maintenance.summaries import compact_score_log, merge_daily_summary

__all__ = [
    "backfill_archives",
    "compact_score_log",
    "consolidate_archives",
    "merge_daily_summary",
    "post_score_history",
    "upsert_post_state",
]
