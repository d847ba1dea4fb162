"""The pipeline over a small table.  Its texts, the toxic ones included, are made up for the test."""

import random

import corpus_pipeline

WORDS = "the report covers water levels in spring while farmers wait for rain and prices of seed rise again".split()
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    source = random.Random(1)

    def line(n=12):
        return " ".join(source.choices(WORDS, k=n))

    passage = "\n".join(line() for _ in range(6))
    texts = {i: "\n".join(line() for _ in range(20)) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] += "\nyou blorbhead"
    texts |= {301: texts[1], 302: f"{texts[2]} {passage}\n{passage}", 303: f"{line(40)}\n{passage}", 304: "123 456", 305: None, 306: ""}
    docs = [(i, t, None if i == 7 else "en", None, None if t is None else len(t)) for i, t in texts.items()]
    tables = _tables(spark, tmp_path, docs, [(i, 1, int(i in toxic)) for i in range(200)])

    packed = corpus_pipeline.run(spark, tables)
    tokens = {r["doc_id"]: r["doc_tokens"] for r in packed.select("doc_id", "doc_tokens").distinct().collect()}
    assert set(tokens) == set(texts) - toxic - {304, 305, 306}
    # The copy has lost its text; the others have lost their passages and the lines of document 2.
    assert tokens[301] == 1 and tokens[303] == 41 and tokens[302] == 97


def test_texts_stay_when_no_language_is_given(spark):
    texts = ["the report", "123 456", None, "", "7 \u0436", "\U00020000"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 4, 5]


def test_columns_named_like_results_stay(spark, tmp_path):
    names = ["score", "predicted", "lang_pred", "lang_spans", "removed_lines"]
    words = [f"the report number {i} covers water levels in spring" for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t), *names) for i, t in enumerate(words)],
                                 f"{DOCS}, {', '.join(f'{n} string' for n in names)}")
    tables = _tables(spark, tmp_path, [], [(i, 1, i % 2) for i in range(30)])
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_toxic, corpus_pipeline.cut_repeated_passages):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in kept.collect()} == {tuple(names)}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [])).collect() == []
