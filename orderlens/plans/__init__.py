"""Jobs that build, publish and materialize whole layers of relations."""
