"""CSV round trips, corpus shaping, and the shape of the physical plans."""

from __future__ import annotations

from qalam.operators import corpus as co
from qalam.operators import stats as st
from qalam.plans import corpus, statistics
from qalam.session import new_run_dir
from qalam.sources import csv as csvio
from qalam.sources import tables

# Made-up rows whose texts carry quotes, commas, newlines, tabs, edge whitespace and Arabic.
ROWS = [
    (1, 'say "hi", ok', "line1\nline2"),
    (2, "  leading and trailing  ", "tab\there، نص"),
    (3, None, '"""'),
    (4, "", "\r\nmixed\rends\n"),
]


def test_csv_round_trip_keeps_texts(spark):
    df = spark.createDataFrame(ROWS, "id bigint, a string, b string")
    path = new_run_dir(spark, "test-csv")
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path, schema="id bigint, a string, b string")
    got = {r.id: (r.a, r.b) for r in back.collect()}
    for rid, a, b in ROWS:
        assert got[rid][1] == b
        assert got[rid][0] == (a or None)


def test_csv_default_options_would_break_rows(spark):
    df = spark.createDataFrame(ROWS[:1], "id bigint, a string, b string")
    path = new_run_dir(spark, "test-csv-default")
    csvio.write_csv(df, path)
    naive = spark.read.csv(path, header=True)
    assert naive.count() != 1


def test_merge_and_stack_laws(spark, sf001):
    merged = corpus.merge_generation_subsets(spark, sf001)
    subsets = tables.read_subsets(spark, sf001)
    assert merged.count() == sum(df.count() for df in subsets.values())
    for method, df in subsets.items():
        part = merged.where(merged.method == method).drop("method")
        assert part.exceptAll(df).count() == 0 and df.exceptAll(part).count() == 0
    labelled = corpus.stack_human_ai(spark, sf001)
    assert labelled.count() == 2 * merged.count()
    report = {r.label: r["count"] for r in corpus.human_ai_label_report(spark, sf001).collect()}
    assert report == {"human": merged.count(), "ai": merged.count()}


def test_load_merged_csv_types(spark, sf001):
    types = dict(corpus.load_merged_csv(spark, sf001).dtypes)
    assert types["record_id"] == "bigint" and types["paper_id"] == "bigint"
    assert types["pub_year"] == "int" and types["generated_at"] == "timestamp"


def test_detect_text_column_cases():
    assert co.detect_text_column(["id", "Context", "text"]) == "Context"
    assert co.detect_text_column(["id", "body"]) == "id"
    assert co.detect_text_column(["normalized_abstract", "raw_text"], skip_derived=True) == "raw_text"
    assert co.detect_text_column(["normalized_abstract", "raw_text"]) == "normalized_abstract"


def test_preview_cuts_long_strings(spark):
    df = spark.createDataFrame([(2, "x" * 41), (1, "y" * 40), (3, None), (4, "z")], "id int, s string")
    rows = co.preview(df, "id").collect()
    assert [r.id for r in rows] == [1, 2, 3]
    assert rows[0].s == "y" * 40 and rows[1].s == "x" * 37 + "..." and rows[2].s is None


def test_vocabulary_example(spark):
    df = spark.createDataFrame([("a b a",), ("b c",), ("",), (None,)], "t string")
    counts = st.word_frequency(df, "t")
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 2, "b": 2, "c": 1}
    row = st.vocabulary_richness(counts).first()
    assert (row.total_tokens, row.total_types, row.type_token_ratio) == (5, 3, 0.6)
    grams = {r.bigram: r["count"] for r in st.ngram_frequency(df, "t", 2).collect()}
    assert grams == {"a b": 1, "b a": 1, "b c": 1}
    empty = st.vocabulary_richness(st.word_frequency(df.where("false"), "t")).first()
    assert (empty.total_tokens, empty.total_types, empty.type_token_ratio) == (0, 0, 0.0)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_plans_stay_in_the_jvm(spark, sf001):
    for df in (
        corpus.clean_corpus(spark, sf001),
        statistics.word_frequency(spark, sf001),
        statistics.document_token_stats(spark, sf001),
        corpus.stylometry_labelled(spark, sf001),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    plan = _plan(statistics.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_per_label_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(statistics.top_words_by_label(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filter_and_columns_reach_the_scan(spark, sf001):
    from qalam.plans import modeling
    from qalam.plans.workspace import Workspace

    ws = Workspace.of(spark, sf001)
    docs = _plan(modeling._documents(ws).select("record_id", "fully_cleaned_abstract"))
    assert "PushedFilters: [IsNotNull(fully_cleaned_abstract), Not(EqualTo(fully_cleaned_abstract,))]" in docs
    assert "ReadSchema: struct<record_id:bigint,fully_cleaned_abstract:string>" in docs
    words = _plan(statistics.word_frequency(spark, sf001))
    assert "ReadSchema: struct<fully_cleaned_abstract:string>" in words


def test_split_reads_prune_partitions(spark, sf001):
    from qalam.plans import modeling
    from qalam.plans.workspace import Workspace

    plan = _plan(modeling.split_rows(Workspace.of(spark, sf001), "train"))
    assert "PartitionFilters: [isnotnull(split" in plan and "(split#" in plan and "= train)" in plan


def test_word_counts_aggregate_before_shuffle(spark, sf001):
    plan = _plan(statistics.word_frequency(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_stemmed_word_frequency_equals_counting_cleaned_text(spark, sf001):
    from qalam.plans.workspace import Workspace

    ws = Workspace.of(spark, sf001)
    merged = corpus.merged_rows(spark, sf001)
    fast = st.stemmed_word_frequency(merged, "original_abstract", corpus.stop_words(ws))
    want = statistics.word_frequency(spark, sf001)
    assert fast.exceptAll(want).count() == 0 and want.exceptAll(fast).count() == 0


def test_counting_does_not_filter_on_computed_text(spark, sf001):
    from qalam.functions import text as tx

    merged = corpus.merged_rows(spark, sf001)
    cleaned = merged.select(tx.clean_and_stem("original_abstract", ["في"]).alias("c"))
    plan = _plan(st.word_frequency(cleaned, "c"))
    assert plan.count("regexp_extract_all") == 1


def test_spread_only_repartitions_inputs_with_too_few_splits(spark):
    many = spark.range(0, 1000, 1, 16)
    assert "Exchange" not in _plan(co.spread(many, minimum=8))
    few = spark.range(0, 1000, 1, 2)
    assert "RoundRobinPartitioning(8)" in _plan(co.spread(few, minimum=8))
