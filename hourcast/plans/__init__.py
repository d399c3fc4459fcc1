"""Jobs that compose operators into workflows and persist their results."""
