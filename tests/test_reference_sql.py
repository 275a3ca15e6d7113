"""Every job that has reference SQL returns the same rows as DuckDB on the sample tables."""

import pytest

from sparkfold.plans import graph, logs, messages, ml, people, purchases, ratings, streams, text, weather
from sparkfold.sources.tables import read_table
from tests.sqlcheck import assert_matches

CASES = [
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.parse_combined_log, logs.PARSE_COMBINED_LOG_SQL),
    (logs.hourly_status_counts, logs.HOURLY_STATUS_COUNTS_SQL),
    (logs.top_urls_daily, logs.TOP_URLS_DAILY_SQL),
    (logs.host_request_counts, logs.HOST_REQUEST_COUNTS_SQL),
    (logs.error_share_by_endpoint, logs.ERROR_SHARE_BY_ENDPOINT_SQL),
    (logs.bytes_by_host_daily, logs.BYTES_BY_HOST_DAILY_SQL),
    (messages.records_per_topic_key, messages.RECORDS_PER_TOPIC_KEY_SQL),
    (messages.repeated_messages, messages.REPEATED_MESSAGES_SQL),
    (graph.hero_connection_counts, graph.HERO_CONNECTION_COUNTS_SQL),
    (graph.most_connected_hero, graph.MOST_CONNECTED_HERO_SQL),
    (graph.hero_name_dictionary, graph.HERO_NAME_DICTIONARY_SQL),
    (graph.adjacency_lists, graph.ADJACENCY_LISTS_SQL),
    (graph.graph_edges, graph.GRAPH_EDGES_SQL),
    (graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    (graph.graph_top_degrees, graph.GRAPH_TOP_DEGREES_SQL),
    (graph.graph_shortest_hops, graph.GRAPH_SHORTEST_HOPS_SQL),
    (graph.hop_distance_histogram, graph.HOP_DISTANCE_HISTOGRAM_SQL),
    (people.teen_people_sql, people.TEEN_PEOPLE_SQL_SQL),
    (people.people_overview, people.PEOPLE_OVERVIEW_SQL),
    (people.friends_by_age, people.FRIENDS_BY_AGE_SQL),
    (people.friends_by_age_truncated, people.FRIENDS_BY_AGE_TRUNCATED_SQL),
    (purchases.customer_spend, purchases.CUSTOMER_SPEND_SQL),
    (purchases.customer_spend_sorted, purchases.CUSTOMER_SPEND_SORTED_SQL),
    (purchases.top_spenders, purchases.TOP_SPENDERS_SQL),
    (purchases.spend_by_item, purchases.SPEND_BY_ITEM_SQL),
    (purchases.spend_by_age, purchases.SPEND_BY_AGE_SQL),
    (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    (ratings.popular_items, ratings.POPULAR_ITEMS_SQL),
    (ratings.popular_items_named, ratings.POPULAR_ITEMS_NAMED_SQL),
    (ratings.title_dictionary, ratings.TITLE_DICTIONARY_SQL),
    (ratings.lookup_titles, ratings.LOOKUP_TITLES_SQL),
    (ratings.latest_ratings, ratings.LATEST_RATINGS_SQL),
    (ratings.distinct_ratings, ratings.DISTINCT_RATINGS_SQL),
    (ratings.item_rating_stats, ratings.ITEM_RATING_STATS_SQL),
    (ratings.user_rating_stats, ratings.USER_RATING_STATS_SQL),
    (ratings.ratings_by_month, ratings.RATINGS_BY_MONTH_SQL),
    (ratings.items_per_user, ratings.ITEMS_PER_USER_SQL),
    (ratings.item_similarity, ratings.ITEM_SIMILARITY_SQL),
    (ratings.similar_items, ratings.SIMILAR_ITEMS_SQL),
    (ratings.similar_items_cluster, ratings.SIMILAR_ITEMS_CLUSTER_SQL),
    (ratings.similar_items_export, ratings.SIMILAR_ITEMS_EXPORT_SQL),
    (ratings.user_holdout_split, ratings.USER_HOLDOUT_SPLIT_SQL),
    (ratings.k_fold_split, ratings.K_FOLD_SPLIT_SQL),
    (text.word_count_raw, text.WORD_COUNT_RAW_SQL),
    (text.word_count_normalized, text.WORD_COUNT_NORMALIZED_SQL),
    (text.word_count_ranked, text.WORD_COUNT_RANKED_SQL),
    (text.top_words_per_book, text.TOP_WORDS_PER_BOOK_SQL),
    (text.vocabulary_size, text.VOCABULARY_SIZE_SQL),
    (weather.extreme_temperatures, weather.EXTREME_TEMPERATURES_SQL),
    (weather.monthly_station_extremes, weather.MONTHLY_STATION_EXTREMES_SQL),
    (ml.naive_bayes_predict, ml.NAIVE_BAYES_PREDICT_SQL),
    (logs.load_access_log, logs.LOAD_ACCESS_LOG_SQL),
    (logs.visitor_sessions, logs.VISITOR_SESSIONS_SQL),
    (ratings.item_based_recommendations, ratings.ITEM_BASED_RECOMMENDATIONS_SQL),
    (ratings.genre_trends, ratings.GENRE_TRENDS_SQL),
    (text.book_keywords, text.BOOK_KEYWORDS_SQL),
    (weather.repair_station_temperatures, weather.REPAIR_STATION_TEMPERATURES_SQL),
    (streams.feed_health_monitor, streams.FEED_HEALTH_MONITOR_SQL),
    (purchases.purchases_with_profiles, purchases.PURCHASES_WITH_PROFILES_SQL),
    (purchases.spend_subtotals, purchases.SPEND_SUBTOTALS_SQL),
    (purchases.bought_together, purchases.BOUGHT_TOGETHER_SQL),
    (logs.requests_after_posts, logs.REQUESTS_AFTER_POSTS_SQL),
    (logs.concurrent_visits, logs.CONCURRENT_VISITS_SQL),
    (logs.outsized_responses, logs.OUTSIZED_RESPONSES_SQL),
    (weather.station_weekly_means, weather.STATION_WEEKLY_MEANS_SQL),
    (weather.warm_spells, weather.WARM_SPELLS_SQL),
    (graph.hero_circles, graph.HERO_CIRCLES_SQL),
    (text.book_index, text.BOOK_INDEX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql)


def test_line_count_matches(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    read_table(spark, folder, "book_lines").select("value").write.text(f"{scratch}/lines")
    df = text.count_lines(spark.read.text(f"{scratch}/lines"))
    assert_matches(df, folder, text.LINE_COUNT_SQL)


def test_co_rated_pairs_small_scale(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert_matches(ratings.co_rated_pairs(spark, folder), folder, ratings.CO_RATED_PAIRS_SQL)
