"""Jobs that build, extend, repair and publish the warehouse."""
