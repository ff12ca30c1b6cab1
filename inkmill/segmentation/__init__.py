"""Word and sentence segmentation for text where spaces and periods don't mark the boundaries."""
