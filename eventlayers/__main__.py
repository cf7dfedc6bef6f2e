from eventlayers.cli import main

raise SystemExit(main())
