"""The corpus pipeline from end to end, on a small made-up corpus."""

import os

import pytest

import corpus_pipeline


def test_all_stages(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    shared = "a footer line that stands below every single document of this site"
    item = "one two three four five six seven eight nine ten eleven"
    texts = {i: f"document {i} speaks of {' '.join(f'w{i}x{j}' for j in range(30))}\n{shared}" for i in range(8)}
    texts |= {20: texts[3], 21: f"before {item} after", 22: "123 456", 23: None}
    rows = [(i, text, "en", "site", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # No letters: 22 and 23.  A copy: 20, whose footer is the one kept, so its text differs by a line.
    assert set(range(8)) | {21} <= set(found) <= set(range(8)) | {20, 21}
    assert found[21]["text"] == "before  after" and found[21]["n_chars"] == 13
    assert all(shared not in found[i]["text"] for i in range(8))
    assert all(len(r["segmentations"]) == 2 for r in found.values())
