"""Multi-step transformations shared by jobs across modules."""
