"""Read-only analyses of captures, history, registry and matrix."""
