"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or conversations:

* ``quality``        – weighs quality rules that vote or abstain into one probability
* ``line_dedup``     – deletes runs of lines that repeat earlier text
* ``ngram_join``     – groups documents whose word shingles overlap
* ``mixing``         – samples documents so that sources, languages and topics meet target shares
* ``packing``        – packs tokenized documents into fixed-length sequences
* ``token_records``  – stores token ids in checksummed binary records with an offset index
* ``fingerprints``   – similarity digests of rare byte windows
* ``revisits``       – resolves "not modified" captures of a web archive to the page they refer to
* ``reply_trees``    – formats the branches of reply trees as chat transcripts
* ``alignment``      – links the tokens that two tokenizers make of the same texts
* ``prefix_trie``    – finds shared beginnings of conversations and what storing them once saves
* ``tree_sums``      – sums over all subtrees of deep or lopsided trees
* ``top_k``          – exact search for the largest inner products over a bit-sliced index
* ``secrets``        – finds credentials and tells live-looking ones from copied examples

``tokens`` runs a public tokenizer inside Spark tasks.
"""
