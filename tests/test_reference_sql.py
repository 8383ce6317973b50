"""Every job that has DuckDB reference SQL returns exactly the rows it states."""

import pytest

from threadlens.plans import activity, communities, labels, metrics, ranking, refresh, sentiment, storage, streams, text, trends
from tests.helpers import assert_same_rows

CASES = {
    "community_overlap": (communities.community_overlap, communities.COMMUNITY_OVERLAP_SQL),
    "author_retention": (communities.author_retention, communities.AUTHOR_RETENTION_SQL),
    "subject_sentiment": (communities.subject_sentiment, communities.SUBJECT_SENTIMENT_SQL),
    "refresh_analysis": (refresh.refresh_analysis, refresh.REFRESH_ANALYSIS_SQL),
    "distinctive_terms": (communities.distinctive_terms, communities.DISTINCTIVE_TERMS_SQL),
    "category_keyword_trends": (trends.category_keyword_trends, trends.CATEGORY_KEYWORD_TRENDS_SQL),
    "activity_surges": (trends.activity_surges, trends.ACTIVITY_SURGES_SQL),
    "discussion_decay": (trends.discussion_decay, trends.DISCUSSION_DECAY_SQL),
    "overall_stats": (activity.overall_stats, activity.OVERALL_STATS_SQL),
    "category_stats": (activity.category_stats, activity.CATEGORY_STATS_SQL),
    "subreddit_stats": (activity.subreddit_stats, activity.SUBREDDIT_STATS_SQL),
    "category_subreddit_stats": (activity.category_subreddit_stats, activity.CATEGORY_SUBREDDIT_STATS_SQL),
    "hourly_volume": (activity.hourly_volume, activity.HOURLY_VOLUME_SQL),
    "weekday_volume": (activity.weekday_volume, activity.WEEKDAY_VOLUME_SQL),
    "category_weekday_volume": (activity.category_weekday_volume, activity.CATEGORY_WEEKDAY_VOLUME_SQL),
    "category_counts": (activity.category_counts, activity.CATEGORY_COUNTS_SQL),
    "load_audit": (activity.load_audit, activity.LOAD_AUDIT_SQL),
    "peak_hour": (activity.peak_hour, activity.PEAK_HOUR_SQL),
    "peak_hour_by_category": (activity.peak_hour_by_category, activity.PEAK_HOUR_BY_CATEGORY_SQL),
    "most_active_day": (activity.most_active_day, activity.MOST_ACTIVE_DAY_SQL),
    "subreddit_score_ranking": (activity.subreddit_score_ranking, activity.SUBREDDIT_SCORE_RANKING_SQL),
    "coerce_timestamps": (activity.coerce_timestamps, activity.COERCE_TIMESTAMPS_SQL),
    "dedup_posts": (activity.dedup_posts, activity.DEDUP_POSTS_SQL),
    "dedup_comments": (activity.dedup_comments, activity.DEDUP_COMMENTS_SQL),
    "assign_category": (activity.assign_category, activity.ASSIGN_CATEGORY_SQL),
    "configured_posts": (activity.configured_posts, activity.CONFIGURED_POSTS_SQL),
    "attach_post_context": (activity.attach_post_context, activity.ATTACH_POST_CONTEXT_SQL),
    "latest_listing": (ranking.latest_listing, ranking.LATEST_LISTING_SQL),
    "top_listing": (ranking.top_listing, ranking.TOP_LISTING_SQL),
    "build_listings": (ranking.build_listings, ranking.BUILD_LISTINGS_SQL),
    "top_comments": (ranking.top_comments, ranking.TOP_COMMENTS_SQL),
    "top_post_by_category": (ranking.top_post_by_category, ranking.TOP_POST_BY_CATEGORY_SQL),
    "top_post_by_subreddit": (ranking.top_post_by_subreddit, ranking.TOP_POST_BY_SUBREDDIT_SQL),
    "top_posts_per_subreddit": (ranking.top_posts_per_subreddit, ranking.TOP_POSTS_PER_SUBREDDIT_SQL),
    "engagement_ratios": (metrics.engagement_ratios, metrics.ENGAGEMENT_RATIOS_SQL),
    "post_age": (metrics.post_age, metrics.POST_AGE_SQL),
    "snapshot_score_changes": (metrics.snapshot_score_changes, metrics.SNAPSHOT_SCORE_CHANGES_SQL),
    "author_activity": (metrics.author_activity, metrics.AUTHOR_ACTIVITY_SQL),
    "label_consensus": (labels.label_consensus, labels.LABEL_CONSENSUS_SQL),
    "clean_text": (text.clean_text, text.CLEAN_TEXT_SQL),
    "word_counts": (text.word_counts, text.WORD_COUNTS_SQL),
    "time_features": (text.time_features, text.TIME_FEATURES_SQL),
    "sanitize_titles": (text.sanitize_titles, text.SANITIZE_TITLES_SQL),
    "text_complexity": (text.text_complexity, text.TEXT_COMPLEXITY_SQL),
    "lexicon_coverage": (sentiment.lexicon_coverage, sentiment.LEXICON_COVERAGE_SQL),
    "score_post_sentiment": (sentiment.score_post_sentiment, sentiment.SCORE_POST_SENTIMENT_SQL),
    "score_comment_sentiment": (sentiment.score_comment_sentiment, sentiment.SCORE_COMMENT_SENTIMENT_SQL),
    "sentiment_distribution": (sentiment.sentiment_distribution, sentiment.SENTIMENT_DISTRIBUTION_SQL),
    "category_sentiment": (sentiment.category_sentiment, sentiment.CATEGORY_SENTIMENT_SQL),
    "sentiment_crosstab": (sentiment.sentiment_crosstab, sentiment.SENTIMENT_CROSSTAB_SQL),
    "comment_sentiment_rollup": (sentiment.comment_sentiment_rollup, sentiment.COMMENT_SENTIMENT_ROLLUP_SQL),
    "daily_activity_by_subreddit": (activity.daily_activity_by_subreddit, activity.DAILY_ACTIVITY_BY_SUBREDDIT_SQL),
    "daily_activity_by_category": (activity.daily_activity_by_category, activity.DAILY_ACTIVITY_BY_CATEGORY_SQL),
    "community_daily_activity": (metrics.community_daily_activity, metrics.COMMUNITY_DAILY_ACTIVITY_SQL),
    "rolling_category_sentiment": (metrics.rolling_category_sentiment, metrics.ROLLING_CATEGORY_SENTIMENT_SQL),
    "headline_metrics": (metrics.headline_metrics, metrics.HEADLINE_METRICS_SQL),
    "correlation_matrix": (metrics.correlation_matrix, metrics.CORRELATION_MATRIX_SQL),
    "evaluate_sentiment": (labels.evaluate_sentiment, labels.EVALUATE_SENTIMENT_SQL),
    "tokenize_comments": (text.tokenize_comments, text.TOKENIZE_COMMENTS_SQL),
    "lemmatize_vocabulary": (text.lemmatize_vocabulary, text.LEMMATIZE_VOCABULARY_SQL),
    "preprocess_comments": (text.preprocess_comments, text.PREPROCESS_COMMENTS_SQL),
    "preprocess_posts": (text.preprocess_posts, text.PREPROCESS_POSTS_SQL),
    "post_keywords": (text.post_keywords, text.POST_KEYWORDS_SQL),
    "top_keywords_by_subreddit": (ranking.top_keywords_by_subreddit, ranking.TOP_KEYWORDS_BY_SUBREDDIT_SQL),
    "upsert_combined_posts": (storage.upsert_combined_posts, storage.UPSERT_COMBINED_POSTS_SQL),
    "upsert_combined_comments": (storage.upsert_combined_comments, storage.UPSERT_COMBINED_COMMENTS_SQL),
    "ingest_post_dumps": (storage.ingest_post_dumps, storage.INGEST_POST_DUMPS_SQL),
    "flatten_dump_comments": (storage.flatten_dump_comments, storage.FLATTEN_DUMP_COMMENTS_SQL),
    "write_listing_snapshots": (storage.write_listing_snapshots, storage.WRITE_LISTING_SNAPSHOTS_SQL),
    "clean_posts_dataset": (storage.clean_posts_dataset, storage.CLEAN_POSTS_DATASET_SQL),
    "clean_comments_dataset": (storage.clean_comments_dataset, storage.CLEAN_COMMENTS_DATASET_SQL),
    "export_by_category": (storage.export_by_category, storage.EXPORT_BY_CATEGORY_SQL),
    "stream_dump_ingest": (streams.stream_dump_ingest, streams.STREAM_DUMP_INGEST_SQL),
    "stream_comment_activity": (streams.stream_comment_activity, streams.STREAM_COMMENT_ACTIVITY_SQL),
    "comment_features": (sentiment.comment_features, sentiment.COMMENT_FEATURES_SQL),
    "sentiment_dataset": (storage.sentiment_dataset, sentiment.SENTIMENT_DATASET_SQL),
    "export_datasets": (storage.export_datasets, storage.EXPORT_DATASETS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
