"""Change feed processing for copies: current state, history and the effect of edits on findings."""
