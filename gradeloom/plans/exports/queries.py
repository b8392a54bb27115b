"""Validate, parse, load and analyse the files in the ``uploads`` table.

Queries that write files use ``output``, which defaults to a new path under the shared directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gradeloom.jobs import intake, lists, loading
from gradeloom.operators import normalise, uploads
from gradeloom.plans.result import result
from gradeloom.sources import exports
from gradeloom.sources.warehouse import Warehouse
from gradeloom.workspace import materialise, new_unique_path

_MAIL_DOMAIN = "student.example"
_CANDIDATE_COLUMNS = (
    "candidate_id row_no first_name last_name gender keycode points max_points outcome"
)
_ITEM_COLUMNS = "item_pos item_name max_points answer_key item_type score_type learning_goal unit keywords"


def validate_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every upload and quarantine those that cannot be loaded."""
    all_uploads = Warehouse(spark, data_dir).uploads
    validation_results = intake.validate_and_quarantine(
        all_uploads, output or new_unique_path(spark, "quarantine")
    )
    return result(
        validation_results,
        "upload_id verdict n_missing first_missing n_items n_records",
    )


def fingerprint_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify files by content hash and count how often each was uploaded."""
    return uploads.compute_fingerprints(Warehouse(spark, data_dir).raw("uploads"))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid upload into its header and records, as text and in file order."""
    return exports.parse_text_records(_load_valid_uploads(spark, data_dir), "upload_id")


def discover_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items declared in each valid upload's header, with their optional columns."""
    return exports.parse_declared_items(
        _load_valid_uploads(spark, data_dir), "upload_id"
    )


def export_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last record for each candidate in each valid upload."""
    attempts = _parse_attempts(_load_valid_uploads(spark, data_dir))
    return result(
        normalise.candidates(attempts, "upload_id"), f"upload_id {_CANDIDATE_COLUMNS}"
    )


def export_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metadata for each test form in each valid upload."""
    attempts = _parse_attempts(_load_valid_uploads(spark, data_dir))
    forms = normalise.forms(attempts, "upload_id")
    return result(forms, "upload_id form row_no test_name centre subject max_points")


def item_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the item metadata in each valid upload to one row per valid record and item."""
    observations = exports.extract_item_observations(
        _load_records(spark, data_dir), "upload_id"
    )
    return result(observations, f"upload_id row_no item_id {_ITEM_COLUMNS}")


def export_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's metadata per valid upload, from the last valid record containing it."""
    observations = exports.extract_item_observations(
        _load_records(spark, data_dir), "upload_id"
    )
    items = normalise.items(observations, "upload_id")
    return result(items, f"upload_id item_id row_no {_ITEM_COLUMNS}")


def export_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each valid upload to one row per record and item."""
    return result(
        exports.responses(_load_records(spark, data_dir), "upload_id"),
        "upload_id row_no item_id candidate_id points response display_time presented_order marked",
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidates added, removed or changed between an exam's consecutive exports."""
    upload_metadata = struct("upload_id", "exam_id", "uploaded_at")
    valid_uploads = _load_valid_uploads(spark, data_dir).withColumn(
        "upload", upload_metadata
    )
    records = exports.records(
        valid_uploads, "upload", with_items=False, with_header=True
    )
    parsed = exports.attempts(records, "upload")
    parsed = materialise(
        parsed.select("upload.*", "row_no", "candidate_id", "points", "outcome")
    )
    revised_uploads = uploads.filter_revised_exam_uploads(parsed.filter("row_no = 0"))
    attempts = parsed.filter("row_no > 0").join(
        revised_uploads, "upload_id", "left_semi"
    )
    return result(
        uploads.export_changes(
            revised_uploads, normalise.candidates(attempts, "upload_id")
        ),
        "upload_id candidate_id exam_id previous_upload_id change "
        "old_points new_points old_outcome new_outcome",
    )


def load_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each exam's latest valid upload into a new store and return load statistics."""
    all_uploads = Warehouse(spark, data_dir).uploads
    load_stats = loading.load_exports(
        all_uploads, output or new_unique_path(spark, "store")
    )
    return result(
        _cast_ids_to_long(load_stats),
        "exam_id upload_id n_candidates n_forms n_items n_responses n_marked "
        "candidate_points response_points",
    )


def recover_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoding: str = "windows-1252",
) -> DataFrame:
    """Load uploads that failed validation only because of their encoding, and report the rest."""
    all_uploads = Warehouse(spark, data_dir).uploads
    return result(
        loading.recover_exports(
            all_uploads, output or new_unique_path(spark, "store"), encoding
        ),
        "upload_id status digest n_candidates n_forms n_items n_responses",
    )


def reload_exams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed a store with loaded exams, overwrite those with a valid upload and return statistics."""
    warehouse = Warehouse(spark, data_dir)
    store_dir = output or new_unique_path(spark, "store")
    loaded_exams = warehouse.exams_in("attempts", "questions", "responses")
    loading.initialize_store(replace(warehouse.tables(), exams=loaded_exams), store_dir)
    return result(
        _cast_ids_to_long(loading.load_exports(warehouse.uploads, store_dir)),
        "exam_id upload_id n_candidates n_forms n_items n_responses response_points",
    )


def upsert_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the candidate and form tables in quarterly batches and return the stored candidates."""
    attempts = Warehouse(spark, data_dir).attempts
    candidates, _ = loading.upsert_attempts(
        attempts, output or new_unique_path(spark, "candidates")
    )
    return result(candidates.read(), f"exam_id {_CANDIDATE_COLUMNS}")


def review_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each exam's review session roster with the name, keycode and email of valid attempts."""
    all_uploads = Warehouse(spark, data_dir).uploads
    return lists.write_rosters(
        all_uploads, output or new_unique_path(spark, "rosters"), _MAIL_DOMAIN
    )


def grade_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each exam's ranked grade list from its latest valid upload and user-entered cut score."""
    all_uploads = Warehouse(spark, data_dir).uploads
    return result(
        lists.write_grade_lists(
            all_uploads, output or new_unique_path(spark, "grades")
        ),
        "exam_id candidate_id first_name last_name points max_points cut_pct "
        "grade whole_grade passed position",
    )


def _load_valid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.sound(Warehouse(spark, data_dir).uploads)


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.records(_load_valid_uploads(spark, data_dir), "upload_id")


def _parse_attempts(valid_uploads: DataFrame) -> DataFrame:
    return exports.attempts(
        exports.records(valid_uploads, "upload_id", with_items=False), "upload_id"
    )


def _cast_ids_to_long(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast("long") for name in ("exam_id", "upload_id")}
    )
