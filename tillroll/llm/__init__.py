"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator that takes and returns DataFrames:

    quality_rules       line frequency per host, rejection of depleted texts
    ngram_join          texts whose word n-grams overlap, grouped
    paragraph_dedup     near-equal paragraphs across documents
    repeated_text       long byte strings that occur more than once
    vector_neighbours   groups of near-equal embedding vectors
    packing             documents packed into fixed-length sequences
    token_files         token ids in bit-packed files with random access
    piece_encoding      merge-type subword encoding and decoding
    lattice_scoring     probability of a text over all its segmentations
    warc                web archives, written and read in byte ranges
    benchmark_overlap   benchmark passages in documents, by winnowing
    tokenizer_alignment tokens of two vocabularies lined up over the same text
    filter_audit        what filters remove in every order of applying them

``queries`` binds each to the tables of a folder; ``common`` holds what they
share. Work in Python runs on Arrow batches inside Spark tasks.
"""
