"""DataFrame-to-DataFrame operators; stateless ones work on streams and tables alike."""
