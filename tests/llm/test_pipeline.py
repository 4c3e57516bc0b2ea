"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged.

The abusive texts and the password are synthetic test data.
"""

from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.queries import read_table
from marquee.llm.segmentation import decode_piece_ids
from marquee.runtime.workspace import materialize
from tests.llm.corpus import edited, edge_case_rows, generate_text, write_tables
from tests.support import assert_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(100 + i, generate_text(i, 120)) for i in range(60)]
    toxic = [(200 + i, f"{generate_text(200 + i, 40)} stupid scum") for i in range(21)]
    duplicates = [(300, clean[0][1]), (301, edited(clean[1][1], 119)), (2, "")]
    contaminated = [(400, f"{generate_text(400, 500)} {generate_text(401, 20)}")]
    secret = (500, "password = hunter2hunter2 ok")
    redacted = (500, "password = [SECRET] ok")
    edge_cases = [row for row in edge_case_rows() if row not in duplicates]
    labels = [(doc_id, 0) for doc_id, _ in clean] + [
        (doc_id, 1) for doc_id, _ in toxic[:-1]
    ]
    data_dir = write_tables(
        tmp_path,
        [*clean, *toxic, *duplicates, *contaminated, secret, *edge_cases],
        labels,
        [(1, generate_text(401, 20))],
    )
    expected = [
        [*clean, *duplicates, *contaminated, secret, *edge_cases],
        [*clean, *contaminated, secret, *set(edge_cases)],
        [*clean, secret, *set(edge_cases)],
        [*clean, redacted, *set(edge_cases)],
    ]
    docs = source_df = read_table(spark, data_dir, "documents")
    for (_, stage), rows in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.schema == source_df.schema
        assert_rows(
            docs,
            [
                (doc_id, text, "en", None, None if text is None else len(text))
                for doc_id, text in rows
            ],
        )
    encoded_df = corpus_pipeline.encode_pieces(spark, docs, data_dir).filter("rank = 1")
    decoded_df = encoded_df.select("doc_id", decode_piece_ids(spark, F.col("ids")))
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in expected[-1]])


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(tmp_path, [])), [])
