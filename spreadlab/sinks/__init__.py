"""Writers for exports, line lists and table versions."""
