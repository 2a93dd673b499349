import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendsight.llm.pseudonyms import SECRET_CONF_KEY
from lendsight.llm.vocabulary import tokenizer_path


def test_each_stage_transforms_previous_stage_output(
    spark, medium_dir, configure, monkeypatch
):
    # Dummy secret, used only in this test.
    configure(SECRET_CONF_KEY, "test")
    stage_outputs = []
    original_pinned = corpus_pipeline.pinned
    monkeypatch.setattr(
        corpus_pipeline,
        "pinned",
        lambda df: stage_outputs.append(original_pinned(df)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, medium_dir).toPandas()

    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    assert all(df.dtypes == documents.dtypes for df in stage_outputs[:-1])
    assert all(
        df.where("n_chars != length(text)").isEmpty() for df in stage_outputs[:-1]
    )
    raw, filtered, line_deduped, near_deduped, pseudonymized = (
        dict(df.select("doc_id", "text").collect())
        for df in [documents, *stage_outputs[:-1]]
    )

    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    assert filtered.items() < raw.items()
    assert (labels.doc_id.isin(filtered) == labels.quality).mean() > 0.97

    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert line_deduped.keys() < filtered.keys() and len(lines) == len(set(lines))
    assert all(
        set(line_deduped[doc_id].split("\n")) <= set(filtered[doc_id].split("\n"))
        for doc_id in line_deduped
    )
    assert near_deduped.items() <= line_deduped.items() and len(
        near_deduped
    ) > 0.99 * len(line_deduped)
    assert pseudonymized != near_deduped and all(
        len(pseudonymized[doc_id]) == len(near_deduped[doc_id])
        for doc_id in near_deduped
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    token_ids = pieces.sort_values("start").groupby("doc_id").token_ids.agg(b"".join)
    decoded = token_ids.map(
        lambda token_bytes: tokenizer.decode(
            memoryview(token_bytes).cast("I").tolist()[:-1]
        )
    )
    assert decoded.to_dict() == pseudonymized
    assert pieces.groupby("sequence_id").length.sum().mean() == pytest.approx(
        1024, rel=0.01
    )
