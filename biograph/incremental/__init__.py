"""Update stored tables incrementally with each batch, without reprocessing their history."""
