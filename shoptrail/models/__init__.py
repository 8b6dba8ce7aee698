"""Models trained on the action log and evaluated on held-out days."""
