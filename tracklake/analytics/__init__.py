"""Analyses of genres, tracks, playlists, snapshots, followers and audio features, beyond the four gold views."""
