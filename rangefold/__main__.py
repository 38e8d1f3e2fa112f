from rangefold.cli import main

raise SystemExit(main())
