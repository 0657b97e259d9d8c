"""Operations of a training-data pipeline: mixing, search, filters, near copies, packing and sharding."""
