"""Text corpus preprocessing for language model training.

Operators are functions over DataFrames. Documents have the columns `doc_id` (an integer) and `text`,
and pages have `url` and `html`. Additional columns are allowed.

    filters     URL rules, main-text extraction, quality rules and the quality classifier
    dedup       SimHash near-duplicates, repeated passages and benchmark decontamination
    scoring     token counts and language-model scores
    mixing      upsampling sources to target weights
    text        shared utilities for text blocks, words, terms and spans
    plans       pipelines that apply each operator to the tables in a corpus folder

The rest of the library does not depend on this package.
"""
