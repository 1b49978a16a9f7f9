"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, and where
it says so ``source``) or vectors, and runs as Spark jobs whose memory per task
does not grow with the corpus. Each module also has one ready-made job that
takes (session, folder of input tables).
"""
