"""Jobs that transform job board listings into draft posts."""
