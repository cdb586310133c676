"""Operators that prepare web documents as training data for language models.

Every operator takes a DataFrame and returns one.  ``documents`` tables have
``doc_id, text, lang, source, n_chars``, ``pages`` tables ``page_id, url, html``.

* ``quality``           -- base text checks and distance from a language's usual histograms.
* ``archive``           -- content-addressed web archive: payloads once, headers apart.
* ``line_templates``    -- lines of recurring templates are removed.
* ``personal_data``     -- e-mail, network, card and phone spans, and a trained span classifier.
* ``url_rules``         -- allow and block rules for hosts and paths.
* ``mixing``            -- copies per document so that sources reach target weights.
* ``near_duplicates``   -- groups of documents with mostly the same word shingles.
* ``packing``           -- token sequences filled from documents.
* ``exact_duplicates``  -- groups of equal texts.
* ``token_counts``      -- tokens per document.
* ``token_alignment``   -- which tokens of two tokenizers stand for the same text.
* ``row_manifest``      -- a hash tree over all rows, with a proof for each.
* ``window_packing``    -- training windows filled with documents, next to no padding.
* ``memo``              -- what tasks remember of texts, within a bound on memory.
* ``queries``           -- each operator applied to its table in a folder.

Intermediate tables go to the folder that ``spark.checkpoint.dir`` names.
"""
