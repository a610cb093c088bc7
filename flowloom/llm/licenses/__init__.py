"""License notice detection using conditional compression."""
