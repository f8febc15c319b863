"""Models trained on the catalog: pair and genre classifiers, clustering and dense embeddings."""
