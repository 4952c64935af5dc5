"""Jobs that inspect, load and publish raw export files."""
