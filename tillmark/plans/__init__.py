"""The warehouse's model graph and the batch jobs that load, build, test and publish it."""
