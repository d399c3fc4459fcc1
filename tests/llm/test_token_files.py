from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from hourcast.llm.queries import WORD_VOCABULARY, get_vocabulary_path
from hourcast.llm.token_files import OrcLayout, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, generate_text


@pytest.mark.parametrize(
    "vocabulary, wordwise",
    [(WORD_VOCABULARY, True), (WORD_VOCABULARY, False), ("byte_bpe_50k.json", True)],
)
def test_files_contain_reference_token_ids_in_document_order(
    spark, tmp_path, vocabulary, wordwise
):
    rows = (
        EDGE_CASE_TEXTS
        + [(3 * i, generate_text(i, i)) for i in range(60)]
        + [(1, "a <|endoftext|> \u0301b")]
    )
    output_path = str(tmp_path / "set")
    vocabulary_path = get_vocabulary_path(vocabulary)
    write_tokens(documents(spark, rows), output_path, vocabulary_path, 2, wordwise)

    actual = sorted(
        read_tokens(spark, output_path).collect(), key=lambda row: row.start
    )
    encode = Tokenizer.from_file(vocabulary_path).encode
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in actual
    ) == to_multiset(
        (i, (*encode(text or "", add_special_tokens=False).ids, 2)) for i, text in rows
    )
    doc_ids = [row.doc_id for row in actual]
    lengths = [len(row.token_ids) for row in actual]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.n_tokens for row in actual] == lengths
    assert [row.start for row in actual] == [0, *accumulate(lengths[:-1])]


def test_stripes_are_indexed_and_point_lookup_skips_most_rows(spark, tmp_path):
    docs = spark.range(20_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    layout = OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4)
    write_tokens(
        docs, str(tmp_path), get_vocabulary_path(WORD_VOCABULARY), 2, layout=layout
    )

    jvm = spark._jvm
    largest_file = max(tmp_path.glob("tokens/*.orc"), key=lambda f: f.stat().st_size)
    options = jvm.org.apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    path = jvm.org.apache.hadoop.fs.Path(str(largest_file))
    reader = jvm.org.apache.orc.OrcFile.createReader(path, options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert len(reader.getStripes()) > 1
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(2468) <= layout.rows_per_index_entry
    # This odd ID is absent but within the min/max statistics, so only the Bloom filter can rule it out.
    assert count_scanned_rows(2469) == 0
    lookup_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 2468")
    assert (
        "EqualTo(doc_id,2468)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    assert lookup_df.count() == 1


def test_empty_input(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), get_vocabulary_path(WORD_VOCABULARY), 2
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
