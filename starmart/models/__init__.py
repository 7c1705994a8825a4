"""Models trained on listening data: recommendations, churn risk, segments, song embeddings and account anomalies."""
