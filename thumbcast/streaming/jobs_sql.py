"""DuckDB SQL for the download queue. The other streaming jobs return the same results as their batch equivalents."""

from thumbcast.plans.collection_sql import LOOSE_KEY

REQUESTED_WITHOUT_DOWNLOAD = f"""
SELECT {LOOSE_KEY} AS video_id FROM score_requests WHERE video_id IS NOT NULL
EXCEPT SELECT video_id FROM comment_fetches WHERE fetch_error IS NULL"""
