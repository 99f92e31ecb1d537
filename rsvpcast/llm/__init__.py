"""Text operators for preparing language-model training data.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text`` and any further columns); :mod:`rsvpcast.llm.jobs` applies them to whole
tables.
"""
