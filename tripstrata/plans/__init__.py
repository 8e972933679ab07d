"""Incremental load planning: checkpoints, offset ranges, backlogs and pagination."""
