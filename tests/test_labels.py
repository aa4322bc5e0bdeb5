"""Wrong labels are found by models that never saw the sample's picture."""

import os

from pyspark.sql import functions as F

from inkwell.operators.labels import find_wrong_labels
from inkwell.operators.samples import drop_invalid_samples
from inkwell.tables import load


def test_replaced_labels_are_suspect(spark):
    samples = drop_invalid_samples(load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "image_samples"))
    # Made up: about 5 % of the samples get another digit.
    replaced = F.pmod(F.xxhash64("sample_id"), F.lit(20)) == 0
    changed = samples.withColumn("label", F.when(replaced, (F.col("label") + 1 + F.col("sample_id") % 9) % 10).otherwise(F.col("label")).cast("int"))
    clean = find_wrong_labels(samples.union(samples)).agg(F.avg(F.col("suspect").cast("int")), F.count("*"), F.count_distinct("sample_id")).first()
    assert clean[0] < 0.1 and clean[1] == clean[2] > 2000
    found = find_wrong_labels(changed).groupBy(replaced.alias("replaced")).agg(F.avg(F.col("suspect").cast("int")).alias("share")).collect()
    share = {r.replaced: r.share for r in found}
    assert share[True] > 0.9 and share[False] < 0.12


def test_a_sample_has_no_say_in_its_own_prediction(spark):
    rows = [(i, F"2024-01-0{1 + i % 2} 00:00:00", [(i // 2) * 40] * 784, i // 2 % 10) for i in range(12)]
    make = lambda rows: spark.createDataFrame(rows, "sample_id long, at string, pixels array<smallint>, label int").withColumn("received_at", F.col("at").cast("timestamp"))
    before = {r.sample_id: r.prediction for r in find_wrong_labels(make(rows)).collect()}
    assert all(before[i] == before[i + 1] is not None for i in range(0, 12, 2))
    after = {r.sample_id: r.prediction for r in find_wrong_labels(make([(i, t, p, 9 if i in (4, 5) else y) for i, t, p, y in rows])).collect()}
    assert after[4] == before[4] and after[5] == before[5]
    same = find_wrong_labels(make([(i, t, rows[0][2], i) for i, t, _, _ in rows[:3]])).collect()
    assert [(r.prediction, r.suspect) for r in same] == [(None, False)] * 3
    assert find_wrong_labels(make(rows).limit(0)).count() == 0
