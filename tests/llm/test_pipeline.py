import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.sources.scratch import ScratchTable
from tests.llm.support import random_text, table
from tests.support import settings

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an in ed ou st wh ing",
    "fr": "é eau oi que ç ai le ment è vi",
}


def write(spark, data_dir, table_name, rows, schema):
    table(spark, rows, schema).write.parquet(str(data_dir / f"{table_name}.parquet"))


@pytest.fixture(params=["broadcast", "salted"])
def joins(request, spark):
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "-1"} if request.param == "salted" else {}
    ):
        yield


def test_each_stage_processes_previous_stage_output(spark, tmp_path, joins):
    rng = random.Random(0)
    languages = enumerate(["en", "fr"] * 20)
    rows = [
        (i, random_text(rng, SYLLABLES[lang], 200), lang, "web")
        for i, lang in languages
    ]
    rows += [
        (40, None, "en", "web"),
        (41, "1234 !!", None, "web"),
        (42, rows[0][1] + " thing", "en", "web"),
        rows[1],
        (None, random_text(rng, SYLLABLES["en"], 20_000), None, None),
    ]
    leaked_text = " ".join(rows[2][1].split()[50:62])
    write(spark, tmp_path, "benchmark", [(0, leaked_text)], "item_id long, text string")
    conflicting_columns = (
        "score",
        "key",
        "matches",
        "n_hit",
        "copies",
        "size",
        "others",
        "document",
    )
    docs_df = table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )

    id_counts_by_stage = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = ScratchTable(stage(spark, docs_df, str(tmp_path)), name).rows
        id_counts_by_stage.append(
            collections.Counter(
                row.doc_id for row in docs_df.select("doc_id").collect()
            )
        )

    identified, deduplicated, decontaminated, mixed, stored = id_counts_by_stage
    assert identified == collections.Counter([*range(40), 42, 1, None])
    assert deduplicated == collections.Counter([*range(40), None])
    assert decontaminated == deduplicated - collections.Counter([2])
    assert (
        mixed
        == {doc_id: 1 if doc_id is None else 2 for doc_id in decontaminated}
        == stored
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write(spark, tmp_path, "documents", [], SCHEMA)
    write(spark, tmp_path, "benchmark", [], "item_id long, text string")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
