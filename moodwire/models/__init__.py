"""Models trained on posts and news: classification, regression, clustering, topics, embeddings."""
