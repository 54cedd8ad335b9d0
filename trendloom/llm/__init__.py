"""Preparation of text corpora for language-model training.

Extraction, filtering, deduplication, decontamination, tokenisation, sharding and packing. Each
module contains one operator or helper; ``queries`` applies them to a directory of input tables.
"""

from trendloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
