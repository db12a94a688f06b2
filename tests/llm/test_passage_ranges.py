"""Suffixes are dealt out by their number, however well repetitive text compresses."""

from sluice.llm import repeated_passages as passages


def test_repetitive_texts_fill_several_ranges(spark, monkeypatch):
    files, stage = {}, passages.stage

    def noted(session, rows, name):
        out = stage(session, rows, name)
        files[name] = len(out.inputFiles())
        return out

    monkeypatch.setattr(passages, "stage", noted)
    monkeypatch.setattr(passages, "RANGE_ROWS", 500, raising=False)
    text = " ".join(f"w{n % 97}" for n in range(600))
    docs = spark.createDataFrame([(n, text) for n in range(300)], "doc_id bigint, text string")
    found = passages.repeated_passages(spark, docs).collect()
    assert sorted((row["doc_id"], row["start_word"], row["end_word"]) for row in found) == [(n, 0, 600) for n in range(300)]
    assert files["matches"] >= 5
