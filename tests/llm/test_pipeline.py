"""The stages from raw documents to packed sequences, run one after the other."""

from collections import defaultdict

import corpus_pipeline


def test_packed_pieces_come_from_distinct_documents(spark, small_tables_dir):
    pieces = corpus_pipeline.run(spark, small_tables_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_document[r.doc_id].append((r.start, r.length, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert 0 < len(by_document) < len(texts)
    kept = [texts[key] for key in by_document]
    assert len(set(kept)) == len(kept) and all(len(text.split()) >= 50 for text in kept)
    for runs, whole in [(sorted(x), x[0][2]) for x in by_document.values()] + [
            (sorted((a, b, 0) for a, b in x), None) for x in by_sequence.values()]:
        at = 0
        for start, length, _ in runs:
            assert start == at
            at += length
        assert at == whole if whole is not None else at <= 4096
