"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and the query that
applies it to the landed corpus tables. Nothing outside this package imports it.

near_duplicates       b-bit MinHash linking of near-duplicate documents
context_tree          context-tree weighting over byte contexts: text log-probabilities
source_mixing         proportionate-fair interleaving of sources by target shares
decontamination       suffix-automaton search for benchmark passages
embedding_duplicates  random-hyperplane hashing with exact cosine links
web_archive           Zstandard WARC writer and reader
sharding              longest-processing-time assignment of text groups to shards
line_quality          linear-chain CRF over lines, aggregated to document quality
toxicity              nearest labelled examples by TF-IDF cosine
tool_calls            linking, ordering and validating tool calls and results
repeated_lines        lines that many documents share, as keep bitmaps per document
prefix_trie           shared beginnings of conversations, with subtree figures from an Euler tour
filter_audit          what text filters remove in every order, from weighted decision diagrams
"""
