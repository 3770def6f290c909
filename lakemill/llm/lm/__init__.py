"""A word-level trigram language model, trained on a full corpus and used to score documents.

Neither the vocabulary nor the model is ever loaded into a single task or broadcast: words are joined to the
vocabulary, and trigrams are shuffled to the model shard that stores them.
"""
