"""Stages of the corpus pipeline on small tables. All texts but the test tables' are made up."""

import os
import random
from inkwell.llm import language, line_dedup, mixing, ngram_join, personal, secrets
from inkwell.tables import load


def test_columns_of_any_name_pass_through(spark):
    names = ["_doc", "_gone", "_found", "_letters", "_keep", "_0", "_DOC_", "same"]
    docs = spark.createDataFrame([(1, "one two three\nfour", 3, "x")], "doc_id long, text string, n_tokens long, source string")
    docs = docs.selectExpr("*", *(f"'{n}' as `{n}`" for n in names))
    model = language.fit_language_model(docs.withColumn("lang", docs["source"]))
    for found in (
        line_dedup.drop_repeated_lines(docs), ngram_join.keep_one_per_group(docs), secrets.find_secrets(docs), personal.find_personal_data(docs),
        language.identify_languages(docs, model), mixing.sample_to_targets(docs, {"source": 1.0}),
    ):
        assert set(docs.columns) <= set(found.columns)
        assert [found.first()[n] for n in names] == names
