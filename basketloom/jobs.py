"""Registry of runnable jobs, keyed by name."""

from basketloom.plans import (
    blending,
    clusters,
    evaluation,
    factor_tuning,
    factors,
    groups,
    ingest,
    itemcf,
    publishing,
    ratings,
    refresh,
    reports,
    similarity,
    tag_lists,
    tags,
    updates,
)
from basketloom.streaming import factors as factor_streams
from basketloom.streaming import orders as order_streams
from basketloom.streaming import requests as request_streams
from basketloom.streaming import tags as tag_streams

JOBS = {
    job.__name__: job
    for job in (
        itemcf.itemcf_recommend,
        itemcf.publish_results_database,
        itemcf.lookup_by_product,
        itemcf.itemcf_ranked_offers,
        itemcf.itemcf_recommend_nearest,
        itemcf.itemcf_candidate_scores,
        itemcf.itemcf_recommend_on_sale,
        itemcf.itemcf_explanations,
        itemcf.itemcf_score_requests,
        factor_tuning.als_recommend,
        factor_tuning.als_recommend_explicit,
        factor_tuning.als_tuning_report,
        tag_lists.tag_recommend,
        tag_lists.tag_recommend_given_groups,
        tag_lists.tag_recommend_stored_groups,
        tag_lists.tag_recommend_personal,
        tag_lists.tag_explanations,
        tag_lists.lookup_by_user,
        refresh.refresh_all_recommendations,
        publishing.publish_stage_tables,
        ingest.load_orders,
        ingest.load_user_tags,
        ingest.import_order_files,
        ingest.import_orders_database,
        reports.dataset_counts,
        reports.input_quality_report,
        reports.user_order_history,
        reports.approx_activity_quantiles,
        reports.approx_audience_sizes,
        ratings.id_dictionaries,
        ratings.extend_id_dictionaries,
        ratings.encode_ratings,
        ratings.split_ratings,
        similarity.item_support,
        similarity.cooccurrence_counts,
        similarity.item_similarity,
        similarity.similar_products,
        similarity.product_families,
        similarity.approx_item_similarity,
        factors.als_implicit_factors,
        factors.als_explicit_factors,
        factors.als_convergence,
        factors.als_predict_requests,
        factors.als_feed_mse,
        factors.als_recommend_unseen,
        factors.als_product_audience,
        factors.als_similar_products,
        factors.approx_als_top_products,
        factors.als_fold_in_users,
        factors.als_warm_start,
        clusters.tag_cluster_users,
        clusters.kmeans_centres,
        clusters.kmeans_fixed_start,
        clusters.kmeans_grid_search,
        clusters.kmeans_choose_k,
        groups.group_cost,
        groups.assign_nearest_group,
        groups.group_summary,
        groups.group_top_tags,
        groups.group_top_products,
        tags.tag_vocabulary,
        tags.user_tag_vectors,
        tags.tag_profiles,
        tags.tag_neighbours,
        tags.approx_tag_neighbours,
        tags.tag_top_products,
        evaluation.baseline_mse,
        evaluation.itemcf_evaluation,
        evaluation.tag_evaluation,
        evaluation.als_evaluation,
        evaluation.recommendation_coverage,
        evaluation.unserved_users,
        blending.blend_recommendations,
        blending.recommend_with_fallback,
        blending.rerank_with_als,
        blending.learn_blend_weights,
        updates.merge_order_feed,
        updates.merge_tag_changes,
        updates.update_item_similarity,
        updates.update_itemcf_results,
        updates.update_tag_results,
        order_streams.stream_order_ingest,
        order_streams.stream_daily_bestsellers,
        order_streams.stream_cooccurrence,
        request_streams.stream_serve_requests,
        request_streams.stream_request_conversions,
        tag_streams.stream_assign_groups,
        tag_streams.stream_kmeans,
        factor_streams.stream_als_update,
    )
}
