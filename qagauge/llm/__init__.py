"""Operations of a training-data pipeline: filtering, deduplication, mixing,
tokenising and scoring of document collections."""
