"""The jobs learn from the rows that are not held out, and from no others."""

import zlib

import pytest

from modelyard.llm import jobs, language, markov, toxicity


class _Seen(Exception):
    pass


def _remainder(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.mark.parametrize("job, module, learn, rows_at, folds, held_out", [
    (jobs.document_languages, language, "fit_languages", 0, 4, 2),
    (jobs.document_toxicity, toxicity, "fit_toxicity", 1, 3, 1),
    (jobs.text_probabilities, markov, "score_texts", None, 10, 0),
])
def test_held_out_rows_are_not_learnt_from(spark, tmp_path, monkeypatch, job, module, learn, rows_at, folds, held_out):
    spark.createDataFrame([(i, f"text {i}", "en") for i in range(100)], "doc_id bigint, text string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    def learnt(*tables):
        rows = tables[0].where(tables[1]) if rows_at is None else tables[rows_at]
        raise _Seen({r["doc_id"] for r in rows.collect()})

    monkeypatch.setattr(module, learn, learnt)
    with pytest.raises(_Seen) as seen:
        job(spark, str(tmp_path))
    assert seen.value.args[0] == {i for i in range(100) if _remainder(i, folds) != held_out}
