"""Writers for replicated targets."""
