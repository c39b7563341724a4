"""Job entry points that read from input paths, write to output paths and report run metrics."""
