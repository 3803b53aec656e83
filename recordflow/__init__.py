"""Line-oriented text jobs on Spark: parsing, validation, token counts, side-table joins,
extremes, byte offsets and text output, in batch and as streams."""
