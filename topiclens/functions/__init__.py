"""Column-level building blocks: text extraction and cleaning, segmentation,
and integer vector arithmetic."""
