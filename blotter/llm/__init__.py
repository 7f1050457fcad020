"""Operations on text corpora and embeddings for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them with production parameters to a folder of tables.
"""
