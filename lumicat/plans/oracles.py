"""Reference SQL per job name, for the jobs whose result SQL can state."""

from lumicat.plans import catalog_sql as c
from lumicat.plans import label_sql as l
from lumicat.streaming.alerts import UNPROCESSED_CHANGES_SQL

REFERENCE_SQL = {
    "class_map_scan": l.CLASS_MAP_SCAN_SQL,
    "label_text_scan": l.LABEL_TEXT_SQL,
    "class_map_conflicts": l.CLASS_MAP_CONFLICTS_SQL,
    "label_text_conflicts": l.LABEL_TEXT_CONFLICTS_SQL,
    "label_dictionary": l.DICTIONARY_SQL,
    "label_integrity_check": l.LABEL_INTEGRITY_V2_SQL,
    "top1_label": l.TOP1_LABEL_SQL,
    "topk_labels": l.TOPK_LABELS_SQL,
    "topk_labels_for_catalog": l.TOPK_LABELS_FOR_CATALOG_SQL,
    "label_distribution": l.LABEL_DISTRIBUTION_SQL,
    "top1_label_by_category": l.TOP1_LABEL_BY_CATEGORY_SQL,
    "unmapped_top_nodes_report": l.UNMAPPED_TOP_NODES_SQL,
    "model_version_compare": l.MODEL_VERSION_COMPARE_SQL,
    "score_vector_validation": l.SCORE_VECTOR_VALIDATION_SQL,
    "embedding_validation": l.EMBEDDING_VALIDATION_SQL,
    "label_confidence_profile": l.LABEL_CONFIDENCE_PROFILE_SQL,
    "distinct_image_work_units": c.DISTINCT_IMAGE_WORK_UNITS_SQL,
    "image_source_route": c.IMAGE_SOURCE_ROUTE_SQL,
    "validate_catalog_rows": c.VALIDATE_CATALOG_ROWS_SQL,
    "location_allow_list": c.LOCATION_ALLOW_LIST_SQL,
    "product_image_rollup": c.PRODUCT_IMAGE_ROLLUP_SQL,
    "change_feed_latest_state": c.CHANGE_FEED_LATEST_STATE_SQL,
    "late_change_report": c.LATE_CHANGE_REPORT_SQL,
    "reenrich_changed_files": c.REENRICH_CHANGED_FILES_SQL,
    "redirect_resolution": c.REDIRECT_RESOLUTION_SQL,
    "image_fetch_http": c.IMAGE_FETCH_HTTP_SQL,
    "image_read_files": c.IMAGE_READ_FILES_SQL,
    "fetch_status_summary": c.FETCH_STATUS_SUMMARY_SQL,
    "alert_unprocessed_changes": UNPROCESSED_CHANGES_SQL,
}
