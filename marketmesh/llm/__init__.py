"""Jobs that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Its jobs expect documents as
``(doc_id, text)`` and vectors as ``(vec_id, embedding)``, with integer ids. Each job selects its
required columns first, so extra input columns never cause name collisions.
"""
