"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators read documents as ``doc_id`` (an integer) and ``text``, and vectors as ``vec_id`` (an
integer) and ``embedding``. They select the required columns first, so extra columns cannot cause
name collisions. Nothing outside this subpackage depends on it.
"""
