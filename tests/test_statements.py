"""Each job with an exactly stated result equals its SQL statement run in DuckDB."""

import pytest

from inkwell.plans import landing, models, profiling, training
from tests.conftest import assert_same_rows, data_dir

CASES = {
    "drop_invalid_samples": (profiling.drop_invalid_samples, profiling.VALID_SAMPLES_SQL),
    "sample_rejects": (profiling.sample_rejects, profiling.SAMPLE_REJECTS_SQL),
    "validation_summary": (profiling.validation_summary, profiling.VALIDATION_SUMMARY_SQL),
    "prepare_samples": (profiling.prepare_samples, profiling.PREPARED_SAMPLES_SQL),
    "scale_pixels": (profiling.scale_pixels, profiling.SCALED_HOLDOUT_SQL),
    "normalize_pixels": (profiling.normalize_pixels, profiling.NORMALIZED_HOLDOUT_SQL),
    "source_volume": (profiling.source_volume, profiling.SOURCE_VOLUME_SQL),
    "late_arrivals": (profiling.late_arrivals, profiling.LATE_ARRIVALS_SQL),
    "dedupe_replayed_samples": (profiling.dedupe_replayed_samples, profiling.DEDUPED_SAMPLES_SQL),
    "label_distribution": (profiling.label_distribution, profiling.LABEL_DISTRIBUTION_SQL),
    "pixel_moments": (profiling.pixel_moments, profiling.PIXEL_MOMENTS_SQL),
    "duplicate_images": (profiling.duplicate_images, profiling.DUPLICATE_IMAGES_SQL),
    "take_samples": (profiling.take_samples, profiling.FIRST_SAMPLES_SQL),
    "assign_batches": (profiling.assign_batches, profiling.SEND_BATCHES_SQL),
    "assign_shards": (profiling.assign_shards, profiling.SHARD_ASSIGNMENT_SQL),
    "shard_sizes": (profiling.shard_sizes, profiling.SHARD_SIZES_SQL),
    "spec_tensor_shapes": (models.spec_tensor_shapes, models.SPEC_TENSORS_SQL),
    "nonfinite_weights": (models.nonfinite_weights, models.NONFINITE_BLOCKS_SQL),
    "average_models": (models.average_models, models.AVERAGED_MODELS_SQL),
    "model_completeness": (models.model_completeness, models.MODEL_COMPLETENESS_SQL),
    "round_weight_change": (models.round_weight_change, models.ROUND_WEIGHT_CHANGE_SQL),
    "shard_divergence": (models.shard_divergence, models.SHARD_DIVERGENCE_SQL),
    "write_chunks": (landing.write_chunks, landing.HOLDOUT_CHUNKS_SQL),
    "chunk_counter_gaps": (landing.chunk_counter_gaps, landing.CHUNK_COUNTER_GAPS_SQL),
    "train_shards": (training.train_shards, training.FIRST_DENSE_STEP_SQL),
    "shard_balance_report": (profiling.shard_balance_report, profiling.SHARD_BALANCE_SQL),
    "sender_quality": (profiling.sender_quality, profiling.SENDER_QUALITY_SQL),
    "daily_label_share": (profiling.daily_label_share, profiling.DAILY_LABEL_SHARE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_statement(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name", ["assign_batches", "average_models", "take_samples", "duplicate_images"])
def test_job_equals_statement_larger(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), sql, folder)
