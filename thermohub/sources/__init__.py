"""Tables, the hub message log as a source, and sinks."""
