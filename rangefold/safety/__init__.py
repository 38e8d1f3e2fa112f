"""Selection of safe id ranges, which can no longer receive late commits."""
