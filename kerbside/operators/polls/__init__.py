"""Transform the operator's API replies into bus arrival facts."""
