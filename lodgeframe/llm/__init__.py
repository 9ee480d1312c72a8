"""Operations for preparing text corpora: deduplication, filtering, scoring, token files, sharding and packing.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of one data folder. Nothing outside this package
imports it.
"""
