"""Client segmentation and behaviour analytics."""
