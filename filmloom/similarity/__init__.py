"""Film similarity using TF-IDF cosine similarity and a weighted score over four attributes."""
