"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

import re

from pyspark.sql import functions as F

import corpus_pipeline
from fleetgauge.folders import StorageDirectory
from fleetgauge.llm.corpus import stored
from fleetgauge.llm.decontamination import find_contamination
from fleetgauge.llm.sentence_pieces import decode_pieces
from fleetgauge.runtime import get_shared_folder
from tests.comparison import assert_rows
from tests.llm.samples import make_text_df, generate_text, write_corpus


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    clean_text = generate_text("clean", 120)
    footer = generate_text("footer", 12)
    benchmark_text = generate_text("item", 60)
    rewrapped = clean_text.replace(" ", "\n", 60).replace("\n", " ", 59)
    unchanged_rows = [
        (1, clean_text),
        (8, generate_text("long", 20_000)),
        (9, generate_text(9, 60)),
        (None, generate_text(0, 60)),
    ]
    rows = [
        *unchanged_rows,
        (2, f"{generate_text(2, 60)}\n{footer}"),
        (3, f"{generate_text(3, 60)}\n{footer.title()}!"),
        (4, clean_text),
        (5, rewrapped),
        (6, f"{generate_text(6, 90)} {benchmark_text} end"),
        (7, f"only {benchmark_text}"),
        (9, generate_text(9, 60)),
        (10, None),
        (11, ""),
        (12, "buy " * 80),
    ]
    corpus_dir = write_corpus(tmp_path, [], [(1, benchmark_text)])
    extra_cols = {
        "n_chars": F.length("text").cast("long"),
        "kept": F.lit(None).cast("string"),
    }
    docs_df = make_text_df(spark, rows).withColumns(extra_cols)
    expected_dtypes = docs_df.dtypes
    remaining_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(10, 11, 12), (4,), (5, 9), (7,)]
    ):
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df, [(doc_id,) for doc_id in remaining_ids], "doc_id")

    decoded_df = decode_pieces(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    )
    expected_docs = [
        *unchanged_rows,
        rows[4],
        (3, generate_text(3, 60)),
        (6, f"{generate_text(6, 90)} end"),
    ]
    expected = [(doc_id, text, len(text), True) for doc_id, text in expected_docs]
    assert_rows(decoded_df, expected, "doc_id", "text", "n_chars", "lossless")


def test_full_run_removes_short_fragments_and_contamination(spark, tmp_path):
    original = "\n".join(generate_text(line, 30) for line in range(10))
    outer_words = generate_text("outer", 12).split()
    inner_text = generate_text("inner", 12)
    nested_text = " ".join(
        [generate_text(3, 80), *outer_words[:6], inner_text, *outer_words[6:], "end"]
    )
    rows = [
        (1, original),
        (2, f"{original}\n{generate_text('own', 20)}"),
        (3, nested_text),
    ]
    rows.append((4, f"{generate_text('short', 45)} {inner_text}"))
    benchmark_rows = [(1, " ".join(outer_words)), (2, inner_text)]
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, benchmark_rows))
    )
    assert_rows(
        decoded_df,
        [(1, original), (3, f"{generate_text(3, 80)} end")],
        "doc_id",
        "text",
    )
    contamination_df = find_contamination(
        decoded_df, make_text_df(spark, benchmark_rows, "item_id")
    )
    assert_rows(contamination_df, [([],), ([],)], "hit_words")


def test_writes_intermediate_tables_and_output_to_separate_directories(
    spark, tmp_path, out
):
    def list_shared_tables():
        names = StorageDirectory(spark, get_shared_folder(spark)).names()
        return [name for name in names if re.fullmatch("fleetgauge-[0-9a-f]+", name)]

    corpus_dir = write_corpus(
        tmp_path, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]
    )
    work_dir = tmp_path / "work"
    tables_before = list_shared_tables()
    result_df = corpus_pipeline.run(
        spark, corpus_dir, output_dir=out, work_dir=work_dir
    )
    assert list_shared_tables() == tables_before
    assert len(list(work_dir.glob("*/_SUCCESS"))) > len(corpus_pipeline.STAGES)
    assert all(str(out) in path for path in result_df.inputFiles())
    assert_rows(result_df, [(1,)], "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
