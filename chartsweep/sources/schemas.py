"""Declared schemas of the medical-coding document database."""

SCHEMAS = {
    "doc_master": (
        "doc_id bigint, status int, case_set string, received_at timestamp_ntz, "
        "discharge_date date, coder_note string"
    ),
    "doc_icd": (
        "icd_code_id bigint, doc_id bigint, diagnosis_code string, seq_no int, "
        "cpt_code_id bigint, coded_at timestamp_ntz, evidence string"
    ),
    "doc_cpt": (
        "cpt_code_id bigint, doc_id bigint, cpt_code string, units int, "
        "charge_amount decimal(12,2)"
    ),
    "doc_code_map": "cpt_code_id bigint, icd_code_id bigint, link_no int",
    "doc_gsp": (
        "gsp_id bigint, doc_id bigint, gsp_group_id bigint, assigned_at timestamp_ntz, "
        "replaced_at timestamp_ntz"
    ),
    "audit_result": (
        "doc_id bigint, audit_id bigint, outcome string, audited_at timestamp_ntz, remark string"
    ),
    "audit_batch": (
        "audit_id bigint, batch_params_id bigint, audit_kind string, created_at timestamp_ntz"
    ),
    "audit_params": (
        "batch_params_id bigint, sample_percent int, selection string, created_at timestamp_ntz"
    ),
    "archive_log": "doc_id bigint, archived_at timestamp_ntz, deleted_date timestamp_ntz",
    "failure_log": (
        "script_name string, document_count bigint, min_doc_id bigint, max_doc_id bigint, "
        "action_date timestamp_ntz, duration bigint, info_message string"
    ),
    "purge_requests": (
        "request_id bigint, requested_at timestamp_ntz, min_doc_id bigint, max_doc_id bigint, "
        "script smallint, iteration int, delete_audit smallint, display_msg smallint, "
        "reason string"
    ),
    "diagnosis_codes": (
        "diagnosis_code string, short_desc string, long_desc string, poa_exempt int, "
        "cc_type int, start_date date, termination_date date, invalid int"
    ),
    "code_file_lines": "line_id bigint, file_kind string, file_name string, line_text string",
    "doc_details": (
        "row_id bigint, table_no int, doc_id bigint, parent_id bigint, other_id bigint, "
        "audit_id bigint, quantity int, note string"
    ),
}

# Clustering column for each table's files: the id column that purges filter on.
ID_COLUMNS = {
    "doc_master": "doc_id",
    "doc_icd": "doc_id",
    "doc_cpt": "doc_id",
    "doc_code_map": "cpt_code_id",
    "doc_gsp": "gsp_id",
    "audit_result": "doc_id",
    "audit_batch": "audit_id",
    "audit_params": "batch_params_id",
    "archive_log": "doc_id",
}
